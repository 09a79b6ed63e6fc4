"""Writers of the engine's outputs: topics or folders, keyed tables, history, store."""
