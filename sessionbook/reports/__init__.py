"""Reports on the register, its history and the scheduler that starts the daily run."""
