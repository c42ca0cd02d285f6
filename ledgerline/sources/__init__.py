"""Reading the stored tables and the landed feed; writing versioned tables and CSV reports."""
