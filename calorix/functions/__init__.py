"""Column-level building blocks: payload validation, exact rounding, display text, statistics."""
