"""Column expressions shared by the operators and queries."""

from streamtally.functions.text import (
    STRIP_CHARS,
    WORD_CLASS,
    WORD_RUN,
    decode_utf8,
    is_blank,
    strip_blanks,
    tokens,
)
from streamtally.functions.logs import (
    FAILED,
    LOG_LINE,
    SUCCEEDED,
    first_field,
    parse_log_line,
    render_log_line,
)
from streamtally.functions.time import (
    bucket_start_ms,
    bucket_start_ts,
    epoch_micros,
    ntz_epoch_micros,
    utc_day,
)

__all__ = [
    "STRIP_CHARS", "WORD_CLASS", "WORD_RUN", "decode_utf8", "is_blank", "strip_blanks", "tokens",
    "FAILED", "SUCCEEDED", "LOG_LINE", "first_field", "parse_log_line", "render_log_line",
    "bucket_start_ms", "bucket_start_ts", "epoch_micros", "ntz_epoch_micros", "utc_day",
    
]
