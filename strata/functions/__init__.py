"""Column expressions shared by the operators."""

from strata.functions.exprs import (
    all_present,
    draw_hash,
    draw_threshold,
    missing_list,
    parse_event_text,
    ranked_before,
    sigmoid,
    softplus,
    winner_order,
)
