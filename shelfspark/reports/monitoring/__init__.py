"""Monitor mail runs using the logs that they send to a mailbox."""
