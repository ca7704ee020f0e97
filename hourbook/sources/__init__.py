"""Sources and sinks: raw pages, user directory, time zone maps, store, catalogs and databases."""
