"""Export sinks: daily files, delivery to the receiver, and the run log."""
