"""DataFrame-to-DataFrame operators: summaries, snapshots, history, audits."""
