"""Reading source tables and delivered files, and writing the output layers."""
