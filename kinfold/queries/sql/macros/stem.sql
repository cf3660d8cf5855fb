regexp_replace(@squeezed(@folded($x)), '[ ,]+(pvt\.? ltd\.?|private limited|llp)$', '')
