"""DataFrame -> DataFrame transforms: cleaning steps, reports, analyses, checks and sketches."""
