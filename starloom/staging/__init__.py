"""Transform raw text into loadable rows: parsed lines, dimension members, and typed order lines with dimension keys.

All transformations here are lazy. The jobs in `plans` and `streaming` perform the writes.
"""
