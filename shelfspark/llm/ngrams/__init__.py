"""An n-gram language model, stored as shards of an Elias-Fano trie."""
