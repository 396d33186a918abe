"""Incremental maintenance of warehouse tables from the purchase log read as a stream."""
