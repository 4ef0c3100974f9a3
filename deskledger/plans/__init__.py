"""Plans that compose operators over a set of sources and reuse expensive intermediate results."""
