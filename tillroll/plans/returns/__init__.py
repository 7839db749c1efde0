"""Match returns to their original purchases."""
