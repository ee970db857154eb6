from feverline.cli import main

raise SystemExit(main())
