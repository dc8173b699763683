"""DataFrame -> DataFrame operators. None collects data-sized results or relies on row order."""
