"""Column-expression helpers shared by the operators (all JVM-side)."""

from shelfwise.functions.numeric import (
    MONEY,
    RATE,
    money,
    pct,
    ratio,
    ratio_or_zero,
    round_half_away,
)
from shelfwise.functions.text import canonical_channel, strip_ws, title_words
from shelfwise.functions.timeparse import parse_order_timestamp
