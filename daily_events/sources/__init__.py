"""Where batches come from: tables, landing CSV lines and configured directories."""
