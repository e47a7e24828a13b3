"""Reports on a collection of register maps: errors the conversion doesn't catch, revision history and reuse."""
