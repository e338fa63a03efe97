"""Dashboard reports, named jobs over a table folder, and layer builds."""
