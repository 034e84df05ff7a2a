"""Column-level helpers: null-safe arithmetic, time conversions, decayed sums."""
