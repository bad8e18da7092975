"""Column expressions: attribute extraction, text parsing and UTC dates."""

from touchcredit.functions.attributes import (
    attribute_elements,
    is_purchase_reference,
    is_touch,
    with_attribute_ids,
)
from touchcredit.functions.parsing import (
    parse_cost,
    parse_flag,
    parse_utc_time,
    utc_date,
    utc_day_start,
)
