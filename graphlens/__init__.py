"""graphlens: analytics over typed knowledge graphs stored as node and edge tables.

Every public function maps DataFrames to DataFrames (``operators``, ``functions``,
``sources``) or runs a whole job from table paths (``plans``, ``streaming``). Nothing
collects rows to the driver; Catalyst plans every step.
"""

__version__ = "0.1.0"
