"""Journal entry testing for period close and audit."""
