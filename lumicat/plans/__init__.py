"""Plans: which moves, links and copies reorganize or restore a library,
computed as tables, and their application to the store table."""
