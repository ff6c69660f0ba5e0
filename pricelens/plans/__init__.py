"""Jobs that read a folder of input tables and run one operator chain each."""
