"""Named jobs over a folder of activity tables, and the pipeline runs that
store their outputs."""
