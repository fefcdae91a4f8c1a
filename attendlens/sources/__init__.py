"""Feed readers (declared schemas) and the mart / ledger sinks."""
