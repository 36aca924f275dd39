"""DataFrame-to-DataFrame operators: diff, star model, checks, history, exploration."""
