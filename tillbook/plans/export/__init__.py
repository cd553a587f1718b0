"""The sales export: its rows, its files, and the jobs that deliver them."""
