"""The pipeline's stages composed from the operators, and runnable jobs over a table folder."""
