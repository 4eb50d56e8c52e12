"""Document sources: scan directories, JSON Lines exports and live document stores."""
