"""DataFrame-to-DataFrame operators: ranking, links, catalog merge, conversion planning and jobs."""
