"""DataFrame transformations: the core models and the skew-safe operators they are built on."""
