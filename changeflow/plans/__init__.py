"""Plan deliveries from configuration, commit history and stored progress."""
