"""Low-cost approximations with known error, using sketches and sampling."""
