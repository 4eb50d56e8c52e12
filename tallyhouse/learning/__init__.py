"""Models trained on the warehouse's tickets and sessions."""
