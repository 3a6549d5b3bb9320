"""Column expressions: payload decoding, strict dates, TSV lines, alert text."""

from tidepool.functions.payload import decode_payload, verdict_columns
from tidepool.functions.text import alert_text, tsv_line

__all__ = ["decode_payload", "verdict_columns", "alert_text", "tsv_line"]
