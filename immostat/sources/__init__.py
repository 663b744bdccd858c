"""Reading inputs and stored tables, landing the lake, publishing results."""
