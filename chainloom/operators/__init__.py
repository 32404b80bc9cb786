"""DataFrame operators of the chain-to-graph conversion and its analytics."""
