"""Credit bureau reporting: contact changes, the events they trigger, and outgoing packets."""
