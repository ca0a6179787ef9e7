"""DataFrame-to-DataFrame operators: cleaning, attribution, the star schema, form and scenarios."""
