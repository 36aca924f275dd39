"""Column-level helpers: JSON record parsing, text normal forms, file-name dates."""

from hopvault.functions.dates import canonical_file_name, snapshot_date_of, snapshot_file_name
from hopvault.functions.records import is_object, json_kind, parse_record, record_keys, with_fields
from hopvault.functions.text import (
    casefold_text,
    double_text,
    left_trim,
    phone_digits,
    postal_pattern,
    spacing_normal_form,
    website_host,
)

__all__ = [
    "canonical_file_name",
    "casefold_text",
    "double_text",
    "is_object",
    "json_kind",
    "left_trim",
    "parse_record",
    "phone_digits",
    "postal_pattern",
    "record_keys",
    "snapshot_date_of",
    "snapshot_file_name",
    "spacing_normal_form",
    "website_host",
    "with_fields",
]
