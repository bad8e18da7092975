"""Detection of credentials in texts, also under layers of encoding.

A layer is scanned for secrets, then every encoded stretch in it (percent
escapes, Unicode escapes, base64, and gzip or zlib data that one of these
held) is decoded into a new layer, until no layer decodes any further.  Layers
are bytes, as what an encoding holds need not be text.  A layer already seen at
the same place is not opened again, so compressed data that unpacks to itself
ends.  Every layer can tell which stretch of the original text a part of it
came from, and findings are reported there.

Compressed data is unpacked to its end, however large.  Large layers lie in
temporary files without a name and are read through memory maps, so the memory
that a text takes does not grow with what it unpacks to.
"""

from __future__ import annotations

import binascii
import hashlib
import mmap
import re
import tempfile
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.columns import free_name, per_value

#: Kinds of secrets: pattern, and the length its last group must have.
KINDS = {
    "assign": (re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE), 8),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
#: One of these is in every text that assigns a secret.
NAMES = (b"passw", b"secret", b"token", b"api")
#: No secret is shorter, openly written or encoded; only compressed data can be.
SHORTEST = len("token=") + 8
ORDER = {kind: i for i, kind in enumerate(KINDS)}

PERCENT = re.compile(rb"(?:%[0-9A-Fa-f]{2}){1,65536}")
ESCAPE = re.compile(rb"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: A stretch in which escapes may hide in each other, and the longer escapes that can end at its last character.
NESTED = re.compile(rb"[%\\&][%\\&#ux{};0-9A-Fa-f]{2,1048575}")
ENDING = re.compile(rb"(?:\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});)\Z")
LONGEST_ESCAPE = 11
HEX_DIGITS = frozenset(b"0123456789ABCDEFabcdef")
ESCAPE_ENDS = HEX_DIGITS | frozenset(b"};")
BASE64 = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
#: The next line of wrapped base64; the dashes that close a PEM block are none.
NEXT_LINE = re.compile(rb"[ \t]*\r?\n[ \t]*(?!-----)([A-Za-z0-9+/_-]+={0,2})")
URL_SAFE = bytes.maketrans(b"-_", b"+/")
#: How gzip and zlib data begins.
PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01^\x9c\xda]")
#: What may lie between the members of gzip data.
NEXT_MEMBER = re.compile(rb"\0*(?=\x1f\x8b\x08)")
#: Bytes within a UTF-8 character, after its first.
INNER = bytes(range(0x80, 0xC0))

#: Layers of more bytes lie in files; data is decoded in pieces of ``PIECE`` bytes.
IN_MEMORY, PIECE = 1 << 24, 1 << 20

FINDINGS = "array<struct<start: int, kind: string, last: int, depth: int>>"


Data = bytes | mmap.mmap


class Layer(NamedTuple):
    """Decoded bytes and how to find where they came from.

    ``steps`` has the function from a start and end in ``data`` to those in the
    layer it was decoded from, and that layer's steps; None is the original.
    All parts of a ``fixed`` layer came from the same place.
    """

    data: Data
    steps: tuple | None = None
    fixed: bool = False

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The start and end in the original text's bytes."""
        steps = self.steps
        while steps:
            source, steps = steps
            start, end = source(start, end)
        return start, end


def held(pieces: Iterable[bytes]) -> Data:
    """The pieces in a row, in memory or, if they are large, in a file."""
    pieces, first, size = iter(pieces), [], 0
    for piece in pieces:
        first.append(piece)
        size += len(piece)
        if size > IN_MEMORY:
            break
    else:
        return b"".join(first)
    with tempfile.TemporaryFile() as file:
        file.writelines(first)
        first.clear()
        file.writelines(pieces)
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


def cut(data: Data, start: int, end: int) -> Iterator[bytes]:
    """``data`` from ``start`` to ``end`` in pieces."""
    for at in range(start, end, PIECE):
        yield data[at:min(at + PIECE, end)]


def scan(data: Data) -> Iterator[tuple[int, str, int]]:
    """(start, kind, end) of the secrets written openly in ``data``, leftmost first within a kind."""
    lower = data.lower() if isinstance(data, bytes) else None
    for kind, (pattern, least) in KINDS.items():
        if kind == "assign" and lower is not None and not any(name in lower for name in NAMES):
            continue
        for m in pattern.finditer(data):
            if m.end(1) - m.start(1) >= least:
                yield m.start(), kind, m.end()


def _replaced(layer: Layer, decoded: Iterator[tuple[int, int, bytes]]) -> Iterator[Layer]:
    """The layer with each (start, end, bytes) put in place of what it was decoded from, if there is any."""
    if (first := next(decoded, None)) is None:
        return
    data = layer.data
    begins, sources = array("q", [0]), [(0, 0, 0)]

    def pieces() -> Iterator[bytes]:
        size = at = 0
        for a, b, raw in chain([first], decoded):
            yield from cut(data, at, a)
            yield raw
            at, size = b, size + a - at + len(raw)
            if not layer.fixed:
                begins.append(size - len(raw))
                sources.append((size, a, b))
        yield from cut(data, at, len(data))

    def source(i: int) -> tuple[int, int]:
        after, a, b = sources[bisect_right(begins, i) - 1]
        return (a, b) if i < after else (b + i - after, b + i - after + 1)

    plain = held(pieces())
    yield layer._replace(data=plain) if layer.fixed else Layer(
        plain, (lambda a, b: (source(a)[0], source(b - 1)[1]), layer.steps))


def _code_point(m: re.Match) -> bytes:
    number = int(m[m.lastindex], 10 if m.lastindex == 5 else 16)
    return chr(number).encode("utf-8", "surrogatepass") if number <= 0x10FFFF else b"\xff"


def _innermost(data: Data) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, bytes) of every stretch of escapes, undone until none is left, however deep they lie in each other.

    Characters are taken one by one, and whenever the last ones make up an
    escape, what it stands for takes their place.  So each character is handled
    once, not once a layer.
    """
    for stretch in NESTED.finditer(data):
        last, begins, ends, raw = bytearray(), array("q"), array("q"), []
        for at, code in enumerate(stretch[0], stretch.start()):
            last.append(code)
            begins.append(at)
            ends.append(at + 1)
            raw.append(None)
            while len(last) > 2 and last[-1] in ESCAPE_ENDS:
                if last[-3] == 37 and last[-2] in HEX_DIGITS and last[-1] in HEX_DIGITS:
                    size, plain = 3, bytes([int(last[-2:], 16)])
                elif last[-1] not in HEX_DIGITS or 92 in last[-6:-3:2]:
                    if not (m := ENDING.search(last[-LONGEST_ESCAPE:])):
                        break
                    size, plain = len(m[0]), _code_point(m)
                else:
                    break
                begin = begins[-size]
                del last[-size:], begins[-size:], ends[-size:], raw[-size:]
                last.append(plain[0])
                begins.append(begin)
                ends.append(at + 1)
                raw.append(plain)
        for undone, items in groupby(range(len(last)), lambda i: raw[i] is not None):
            if undone:
                items = list(items)
                yield begins[items[0]], ends[items[-1]], b"".join(raw[i] for i in items)


def unpack(data: Data, at: int) -> tuple[Data, int, int]:
    """(content, end, where to look on) of the gzip or zlib data at ``at``.

    Gzip members in a row are one content.  Data that is cut off or damaged
    gives what can be read; more data may then begin inside it.
    """
    end = after = at

    def pieces() -> Iterator[bytes]:
        nonlocal end, after
        while True:
            reader, after = zlib.decompressobj(wbits=47), end + 1
            try:
                while not reader.eof:
                    if not (packed := data[end:end + 4096]):
                        yield reader.flush()
                        return
                    plain = reader.decompress(packed, PIECE)
                    end += len(packed) - len(reader.unconsumed_tail) - len(reader.unused_data)
                    yield plain
            except zlib.error:
                return
            after = end
            if not (gap := NEXT_MEMBER.match(data, end)):
                return
            end = gap.end()

    return held(pieces()), end, after


def _unpacked_layers(layer: Layer) -> Iterator[Layer]:
    at = 0
    while m := PACKED.search(layer.data, at):
        plain, end, at = unpack(layer.data, m.start())
        if plain:
            place = layer.origin(m.start(), end)
            yield Layer(plain, (lambda a, b, place=place: place, None), True)


def _base64_stretches(data: Data, fixed: bool) -> Iterator[tuple[array, int, int]]:
    """(starts of the lines, their width, end) of every base64 stretch.

    Each line is a stretch of its own.  Lines of one width and the line after
    them, if it is no longer, are also a stretch together.  If ``fixed``, only
    the first line's start is given.
    """
    joined = 0
    for m in BASE64.finditer(data):
        width, end = m.end() - m.start(), m.end()
        yield array("q", [m.start()]), width, end
        if m.start() < joined:
            continue
        starts, size = array("q", [m.start()]), width
        while size == width and data[end - 1:end] != b"=" and (line := NEXT_LINE.match(data, end)):
            size = line.end(1) - line.start(1)
            if size > width:
                break
            if not fixed:
                starts.append(line.start(1))
            end = line.end(1)
            if size == width:
                joined = end
        if end > m.end():
            yield starts, width, end


def _from_base64(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The bytes of base64 in either alphabet; white space and an odd last character do not count."""
    rest = b""
    for piece in pieces:
        rest += piece.translate(URL_SAFE, b" \t\r\n=")
        whole = len(rest) // 4 * 4
        yield binascii.a2b_base64(rest[:whole])
        rest = rest[whole:]
    if len(rest) > 1:
        yield binascii.a2b_base64(rest + b"=" * (4 - len(rest)))


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    for starts, width, end in _base64_stretches(layer.data, layer.fixed):
        raw = held(_from_base64(cut(layer.data, starts[0], end)))
        if len(raw) < SHORTEST and not PACKED.match(raw):
            continue
        if layer.fixed:
            yield layer._replace(data=raw)
            continue

        def source(a: int, b: int, starts: array = starts, width: int = width, end: int = end,
                   size: int = len(raw)) -> tuple[int, int]:
            if (a, b) == (0, size):
                return starts[0], end
            first, last = a // 3 * 4 + a % 3, (b - 1) // 3 * 4 + (b - 1) % 3 + 1
            return starts[first // width] + first % width, starts[last // width] + last % width + 1

        yield Layer(raw, (source, layer.steps))


def decode_layers(layer: Layer, decoded: bool = True) -> Iterator[Layer]:
    """Every layer that one decoding step makes of ``layer``, compressed data aside.

    In a layer that was decoded itself, all escapes left are undone at once.
    """
    data = layer.data
    if decoded:
        yield from _replaced(layer, _innermost(data))
        yield from _base64_layers(layer)
        return
    if data.find(b"%") >= 0:
        yield from _replaced(layer, ((m.start(), m.end(), binascii.unhexlify(m[0].replace(b"%", b"")))
                                     for m in PERCENT.finditer(data)))
    if data.find(b"\\") >= 0 or data.find(b"&#") >= 0:
        yield from _replaced(layer, ((m.start(), m.end(), _code_point(m)) for m in ESCAPE.finditer(data)))
    yield from _base64_layers(layer)


def find_secrets(text: str | None) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, depth) of every secret, by start and kind; depth 0 is the text itself.

    The depth counts decoding steps; escapes within escapes are at most two.
    Positions count the original text's characters, the end exclusive.  The
    same place and kind is reported once, at its smallest depth.
    """
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    found = {place: 0 for place in scan(data)}
    seen: dict[tuple, int] = {}
    work = [decode_layers(Layer(data), decoded=False)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        depth = len(work)
        if not layer.data:
            continue
        key = hashlib.blake2b(layer.data, digest_size=16).digest(), layer.origin(0, len(layer.data))
        if seen.get(key, depth + 1) <= depth:
            continue
        seen[key] = depth
        for start, kind, end in scan(layer.data):
            first, last = layer.origin(start, end)
            found[first, kind, last] = min(depth, found.get((first, kind, last), depth))
        work.append(chain(decode_layers(layer), _unpacked_layers(layer)))
    if len(data) > len(text):
        at = count = 0
        characters = {}
        for place in sorted({p for start, _, end in found for p in (start, end)}):
            count += len(data[at:place].translate(None, INNER))
            characters[place] = count
            at = place
        found = {(characters[a], kind, characters[b]): depth for (a, kind, b), depth in found.items()}
    return sorted(((*place, depth) for place, depth in found.items()),
                  key=lambda x: (x[0], ORDER[x[1]], x[2]))


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the array column ``into`` with (start, kind, last, depth) of each secret; empty for null texts."""
    return docs.withColumn(free_name(docs.columns, into), per_value(find_secrets, FINDINGS)(text))


def mask(value: dict | None, label: str) -> str | None:
    """The text with each stretch of overlapping findings replaced by ``label``."""
    if value is None:
        return None
    text, kept, at = value["text"], [], 0
    for finding in value["found"]:
        if finding["start"] >= at:
            kept += [text[at:finding["start"]], label]
        at = max(at, finding["last"])
    return "".join(kept) + text[at:]


def redact_secrets(docs: DataFrame, text: str = "text", label: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; no row is dropped, null texts stay null."""
    found = with_secrets(docs, text)
    into = found.columns[-1]
    hit = F.size(into) > 0
    masked = per_value(lambda v: mask(v, label), "string")
    return found.withColumn(text, F.when(hit, masked(
        F.when(hit, F.struct(F.col(text).alias("text"), F.col(into).alias("found"))))).otherwise(F.col(text))).drop(into)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each kind written openly, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs)
    place = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["last"].cast("string"))
    open_ones = F.filter("secrets", lambda x: x["depth"] == 0)
    count = lambda kind: F.size(F.filter(open_ones, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(F.array_join(F.transform(open_ones, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", place), ",").alias("spans"))
