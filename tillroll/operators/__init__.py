"""DataFrame -> DataFrame operators of the clean layer, merges and marts."""
