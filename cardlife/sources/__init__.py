"""Reading raw landed files and stored tables; writing tables and views."""
