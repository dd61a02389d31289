"""Quality gates for incoming data, constraints on stored data, and feed diagnostics."""
