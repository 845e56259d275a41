"""Trading signals and early warnings derived from news data alone."""
