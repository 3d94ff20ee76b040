"""Business logic for the game store, as DataFrame transformations. ``gamekin.jobs`` connects them to file I/O."""
