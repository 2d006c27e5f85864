"""Table-level operators: cleaning, splits, scores, tickets, backtests, form."""
