"""DataFrame transforms from raw messages to positions, and the skew-safe building blocks."""
