"""Jobs as DataFrame plans: reports, dashboard datasets, extract preparation,
loads, SQL routines, sketches and scoring."""
