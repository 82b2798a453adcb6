"""Building blocks shared by several shop reports and jobs."""
