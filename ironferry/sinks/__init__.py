"""Writers that stage their output and then move it into place, without deleting any data."""
