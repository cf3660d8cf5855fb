least(1, exp(-date_diff('month', $x, DATE '2026-06-15') / 12))
