@titled(@squeezed(@scrubbed($x)))
