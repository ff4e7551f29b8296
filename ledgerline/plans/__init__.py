"""Plans: ready-to-run queries over a folder of tables, and the layer jobs."""
