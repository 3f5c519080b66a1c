"""Column expressions: UTC time arithmetic, CSV field splitting and mart scalars."""
