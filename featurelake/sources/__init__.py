"""Inputs and outputs: the table folder, the release catalog, the taxonomy and the sinks."""
