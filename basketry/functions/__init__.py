"""Column helpers: exact rounding, wall-clock seconds, sized broadcast, distributed ranking."""
