from proxyledger.cli import main

raise SystemExit(main())
