"""Table loaders, spot cleaning and text-line readers."""
