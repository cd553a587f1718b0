"""Fleet monitoring: export attempts, remote commands and heartbeats."""
