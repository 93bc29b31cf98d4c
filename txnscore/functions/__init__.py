"""Column expressions. They start no job and work in batch and streaming queries alike."""
