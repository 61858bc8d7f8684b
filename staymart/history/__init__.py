"""Tables and reports that track market changes across snapshots."""
