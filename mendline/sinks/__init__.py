"""Table and file writers that never expose partial output after a task failure or an interrupted job."""
