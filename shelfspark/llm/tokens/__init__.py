"""Text tokenization and storage of token ids in searchable binary files."""
