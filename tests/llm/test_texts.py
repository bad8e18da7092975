"""Per-text functions against plain restatements of what they compute."""

import base64
import gzip
import itertools
import math
import os
import random
import urllib.parse
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from touchcredit.llm import decontamination, mixing, quality, repeats, secrets, simhash, token_counts, toxicity, warc


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", " \n", "one", "A b c d", "a b c d e f a b c d", "é ü " * 9):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        expected = 0
        for bit in range(64):
            if 2 * sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) > len(shingles):
                expected |= 1 << bit
        assert simhash.fingerprint(text.encode()) % 2 ** 64 == expected
    assert simhash.fingerprint(None) == 0


def test_phrase_automaton_finds_every_window():
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    for _ in range(60):
        items = [(str(i), decontamination.words_of(say(rng.randint(0, 9)).encode())) for i in range(4)]
        automaton = decontamination.PhraseAutomaton(items, 4)
        text = say(30)
        words = text.encode().split()
        hit, met = set(), set()
        for name, item in items:
            size = min(4, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words)):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    met.add(name)
        total, spans, names = automaton.matches(text.encode())
        assert (total, {s[0] for s in spans}, names) == (30, hit, sorted(met))
        assert all(text[a:b].encode() == words[i] for i, a, b in spans)


def test_hit_words_are_cut_with_what_lies_between_them():
    automaton = decontamination.PhraseAutomaton([("1", [b"one", b"two"])], 10)
    _, spans, _ = automaton.matches("Été: ONE, two! end".encode())
    hits = [dict(zip(("word", "first", "last"), s, strict=True)) for s in spans]
    assert decontamination.cut_spans("Été: ONE, two! end", hits) == "Été: ! end"


# The credentials below are made up for these tests.
SECRET = "password=Abcd1234efgh"


@pytest.mark.parametrize("wrap", [
    lambda s: urllib.parse.quote(s, safe="").replace("p", "%70"),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(base64.b64encode(s.encode())).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: urllib.parse.quote(base64.b64encode(s.encode()).decode() + "="),
    lambda s: base64.b64encode(gzip.compress(gzip.compress(s.encode()))).decode(),
    lambda s: urllib.parse.quote(gzip.compress(s.encode())),
    lambda s: base64.b64encode(f"café {s}".encode("latin-1")).decode(),
])
def test_wrapped_secret_is_found_where_it_is_wrapped(wrap):
    wrapped = wrap(SECRET)
    found = secrets.find_secrets(f"é see {wrapped} here")
    assert any(kind == "assign" and depth > 0 and 6 <= start < end <= 6 + len(wrapped)
               for start, kind, end, depth in found)


@pytest.mark.parametrize("line_break", ["\n", "\r\n    "])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_secret_in_wrapped_base64_is_found_across_lines(pack, line_break):
    noise = random.Random(4).randbytes(90).hex(" ")
    code = base64.b64encode(pack(f"{noise[:40]} {SECRET} {noise}".encode())).decode()
    wrapped = line_break.join(code[i:i + 64] for i in range(0, len(code), 64))
    text = f"-----BEGIN DATA-----{line_break}{wrapped}{line_break}-----END DATA-----"
    places = [(a, b) for a, kind, b, _ in secrets.find_secrets(text) if kind == "assign"]
    first = text.index(wrapped)
    assert any(first <= a < text.index(line_break, first) < b <= first + len(wrapped) for a, b in places)


def test_compressed_data_is_read_to_its_end():
    filler = b"some words, " * 1_500_000
    coded = base64.b64encode(SECRET.encode())
    for packed in (gzip.compress(filler + coded),
                   gzip.compress(b"one") + gzip.compress(SECRET[:12].encode()) + gzip.compress(SECRET[12:].encode()),
                   gzip.compress(SECRET.encode() + b" " + random.Random(5).randbytes(9000))[:-3000]):
        text = f"see {base64.b64encode(packed).decode()} here"
        assert {(a, kind, b) for a, kind, b, _ in secrets.find_secrets(text)} >= {(4, "assign", len(text) - 5)}


def test_many_layers_of_escapes():
    found = secrets.find_secrets(f"%{'25' * 1100}70{SECRET[1:]}")
    assert [depth for _, kind, _, depth in found if kind == "assign"] == [2]


def test_open_secrets():
    text = f"x {SECRET} AKIA{'A' * 12} AKIA123 {'0f' * 16} token: short TOKEN:\"abcdefgh\""
    found = [(kind, text[a:b]) for a, kind, b, depth in secrets.find_secrets(text) if depth == 0]
    assert found == [("assign", SECRET), ("access", f"AKIA{'A' * 12}"), ("hex", "0f" * 16), ("assign", 'TOKEN:"abcdefgh')]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, merges = Tokenizer.from_file(path), token_counts.PairMerges(path)
    rng = random.Random(2)
    letters = "aAsStTlLeE'  \n\t.,!|09éßΣςİK한日😀́‍\x00\x1c\x85"
    texts = ["", "<|endoftext|>x<|startoftext|>", "untranslatability's", "a" * 3000]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]
    for text in texts:
        assert merges.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    assert merges.count(None) == 0


def test_repeated_words_counts_words_in_repeated_windows():
    assert quality.repeated_words(b"a b c d a b c".split()) == 6
    assert quality.repeated_words(b"a a a a a".split()) == 5
    assert quality.repeated_words(b"a b c".split()) == 0
    assert quality.measure("é b\n \n\né b\n#".encode())[:5] == (5, 5, 1, 1, 0)
    assert quality.measure(None)[0] == 0


def test_posterior_trusts_rules_that_agree():
    patterns = [("+++", 900), ("---", 60), ("--+", 30), ("+-+", 20), ("0++", 50)]
    learned = quality.learn_posteriors(patterns)
    assert learned["+++"] > 0.9 > 0.1 > learned["---"]
    assert quality.learn_posteriors([]) == {}


def test_nearest_examples_equal_a_full_search():
    rng = random.Random(3)
    weights = {t: rng.uniform(0.01, 5) for t in "abcdefgh"}
    texts = [{t: rng.randint(1, 3) for t in rng.sample("abcdefgh", rng.randint(1, 4))} for _ in range(300)]
    postings = [([i for i, text in enumerate(texts) if t in text], [text[t] for text in texts if t in text]) for t in weights]
    index = toxicity.ExampleIndex(weights, postings, [(str(i), i % 2) for i in range(300)], 0.1, block=7)

    def vector(text):
        raw = {t: (1 + math.log(n)) * weights[t] for t, n in text.items()}
        return {t: w / math.hypot(*raw.values()) for t, w in raw.items()}

    stored = [vector(texts[int(name)]) for name, _ in index.examples]
    for text in texts[:100]:
        query = vector(text)
        full = sorted((-round(sum(w * s.get(t, 0) for t, w in query.items()), 9), i) for i, s in enumerate(stored))[:10]
        near = index.nearest({index.terms[t]: n for t, n in text.items()}, 10)
        assert near[0][0] == 1 and [c for c, _ in near] == pytest.approx([-c for c, _ in full], abs=2e-9)


def test_equal_beginnings_are_equal_strings():
    rng = random.Random(4)
    for _ in range(60):
        length = rng.choice([3, 12, 40])
        text = b"".join(bytes(rng.choices(b"ab", k=rng.randint(1, 60))) * rng.randint(1, 3) + b"\0" for _ in range(4))
        suffixes, classes = repeats.equal_beginnings(np.frombuffer(text, np.uint8), length)
        seen = {}
        for start, label in zip(suffixes.tolist(), classes.tolist(), strict=True):
            string = text[start:start + length]
            if len(string) == length and 0 not in string:
                assert seen.setdefault(string, label) == label
        assert len(set(seen.values())) == len(seen)


def test_sources_stay_within_a_block_of_their_weights_at_every_slot():
    rng = random.Random(6)
    cases = [{"a": 49, "b": 30, "c": 17, "d": 1}, {"a": 0.9995, "b": 0.0004, "c": 0.0001},
             {str(i): rng.random() ** 4 + 1e-6 for i in range(100)}]
    for weights in cases:
        exact = {s: Fraction(w) for s, w in weights.items()}
        total, counts = sum(exact.values()), dict.fromkeys(weights, 0)
        for slot, source in enumerate(itertools.islice(mixing.deal_slots(mixing.whole_weights(weights), counts.copy()), 5000), 1):
            counts[source] += 1
            assert all(abs(counts[s] - w * slot / total) < 1 for s, w in (exact.items() if slot % 97 == 0 else [(source, exact[source])]))


def test_stretches_place_every_block_once_whatever_their_length():
    blocks, weights = {"a": 300, "b": 41, "c": 0, "d": 77}, {"a": 0.5, "b": 0.3, "c": 1, "d": 0.1}
    orders = []
    for stretch in (1, 7, 1000):
        slots = {}
        for start, n, shares in mixing.plan_stretches(blocks, weights, stretch):
            rows = [dict(zip(("source_name", "weight", "first", "placed"), share, strict=True)) for share in shares]
            slots |= {start + offset: (source, block) for source, block, offset in mixing.place_blocks({"slots": n, "shares": rows})}
        assert sorted(slots) == list(range(sum(blocks.values())))
        assert sorted(slots.values()) == [(s, i) for s, n in blocks.items() for i in range(n)]
        orders.append(slots)
    assert orders[0] == orders[1] == orders[2]


def test_archive_records_round_trip_in_any_chunks():
    blocks = [b"", b"x" * 70_000, b"a\r\n\r\nb", bytes(range(256))]
    archive = b"".join(warc.write_record([("WARC-Type", "resource")], b) + warc.EMPTY_MEMBER for b in blocks)
    for size in (1, 7, 1 << 20):
        chunks = (archive[i:i + size] for i in range(0, len(archive), size))
        assert [r.block for r in warc.read_records(chunks)] == blocks
    with pytest.raises(ValueError):
        list(warc.read_records([archive[:-40]]))


@pytest.mark.parametrize("nested, plain", [
    ("%" + "25" * 250_000 + "41", "A"), ("\\u005c" + "u005c" * 50_000 + "u0041", "A"), ("&#38;" + "#38;" * 100_000 + "#65;", "A"),
    ("%" * 100_000 + "3" * 99_999 + "41", "A"), ("%5c%75%300%25341", "A"), ("50% {x}; %zz \\u12", "50% {x}; %zz \\u12")])
def test_escapes_nested_to_any_depth_are_undone_at_once(nested, plain):
    data, done, at = nested.encode(), [], 0
    for start, end, raw in secrets._innermost(data):
        done += [data[at:start], raw]
        at = end
    assert b"".join([*done, data[at:]]).decode() == plain
    found = secrets.find_secrets(f"token={nested}bcdefghi89")  # a made-up token
    assert len(found) < 8
    assert ("assign", 6 + len(nested) + 10) in {(kind, last) for _, kind, last, _ in found} or plain != "A"
