"""Input readers, output storage, and the shared workspace directory for intermediate results."""
